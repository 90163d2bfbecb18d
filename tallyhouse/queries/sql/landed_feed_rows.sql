-- uses: winning_feed
SELECT * EXCLUDE (feed_id, delivered_at), delivered_at AS load_timestamp FROM winning_feed
