-- Loadable feed rows under their feed number, so that the statements made for unique landing ids can clean them.
-- uses: loadable_feed
SELECT * REPLACE (feed_id::VARCHAR AS transaction_id), transaction_id AS source_id FROM loadable_feed
