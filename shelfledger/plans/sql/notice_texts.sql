SELECT occurred_at AS text FROM ecommerce_feed
