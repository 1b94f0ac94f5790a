-- Every claim line with the piece of at most 450 lines that it falls in.
WITH RECURSIVE in_days AS (
  SELECT *, min(sequencenumber) OVER (PARTITION BY member_id, claimid) AS claim,
         (row_number() OVER (PARTITION BY member_id, claimid, fromdate ORDER BY sequencenumber) - 1)
           // 450 AS block_of_day
  FROM claim_lines
), in_blocks AS (
  SELECT *, dense_rank() OVER (PARTITION BY claim ORDER BY fromdate NULLS LAST, block_of_day) AS block
  FROM in_days
), blocks AS (
  SELECT claim, block, count(*) AS size FROM in_blocks GROUP BY claim, block
), packed AS (
  SELECT claim, block, 1 AS piece_no, size AS filled FROM blocks WHERE block = 1
  UNION ALL
  SELECT blocks.claim, blocks.block, if(filled + size > 450, piece_no + 1, piece_no),
         if(filled + size > 450, size, filled + size)
  FROM packed
  JOIN blocks ON blocks.claim = packed.claim AND blocks.block = packed.block + 1
)
SELECT * EXCLUDE (claim, block, block_of_day, filled) FROM in_blocks JOIN packed USING (claim, block)
