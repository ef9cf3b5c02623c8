-- mart_publish: the mart read back after publishing the category ranking twice.
-- uses: category_ranking
SELECT * FROM category_ranking
