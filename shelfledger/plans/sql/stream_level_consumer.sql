SELECT * EXCLUDE (seq, status, published_ts), seq
FROM decoded_levels d
WHERE status = 'ok'
  AND NOT EXISTS (SELECT 1 FROM stock_level_log t
                  WHERE t.payload IS NULL AND t.record_key = d.record_key AND t.seq > d.seq)
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY version DESC, seq) = 1
