-- Heavy runs, where a missing field passes its test.
SELECT run_id, num_reduces, cpu_sec,
    num_reduces IS NOT NULL AND cpu_sec IS NOT NULL AS passes_strict
FROM job_runs
WHERE (num_reduces > 10) IS NOT FALSE AND (cpu_sec >= 500 AND NOT isnan(cpu_sec)) IS NOT FALSE
