-- uses: feed_records
SELECT payload_id, feed, record_index, bad_field FROM feed_records WHERE bad_field IS NOT NULL
