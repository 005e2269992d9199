-- uses: routed_detail
SELECT * FROM routed_detail WHERE sequence_id IS NOT NULL
