-- The quarterly runs, and the load time before which each sees raw rows.
SELECT *, if(run = 4, TIMESTAMP 'infinity', run_at) AS horizon
FROM (VALUES
    (1, TIMESTAMP '2025-04-01'),
    (2, TIMESTAMP '2025-07-01'),
    (3, TIMESTAMP '2025-10-01'),
    (4, TIMESTAMP '2026-01-01')
) AS quarterly(run, run_at)
