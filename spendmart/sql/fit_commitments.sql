-- The commitments that a load accepts.
SELECT * FROM coded_commitments WHERE id NOT IN (SELECT id FROM load_rejects)
