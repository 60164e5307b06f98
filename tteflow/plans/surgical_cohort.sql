-- Eligible bypass operations with phenotype and follow-up (one row per operation).
WITH hist AS (
  SELECT scrssn, hxchf FROM (
    SELECT scrssn, hxchf, row_number() OVER (PARTITION BY scrssn ORDER BY history_id) AS rn
    FROM hf_history) WHERE rn = 1
),
ops AS (
  SELECT r.*, h.hxchf,
    CASE WHEN lvcgrade = 1 THEN 1 WHEN lvcgrade IN (2, 3) THEN 2 WHEN lvcgrade IN (4, 5, 6) THEN 3 END AS lvef,
    CASE WHEN fcc IS NULL OR fcc IN (0, 1) THEN 1 WHEN fcc = 2 THEN 2 WHEN fcc = 3 THEN 3 WHEN fcc > 3 THEN 4 END AS nyha,
    (coalesce(upper(trim(cpt01)) BETWEEN '33510' AND '33523' AND length(trim(cpt01)) = 5, false)
      OR coalesce(upper(trim(cpt01)) BETWEEN '33533' AND '33536' AND length(trim(cpt01)) = 5, false)
      OR coalesce(upper(trim(cpt02)) BETWEEN '33510' AND '33523' AND length(trim(cpt02)) = 5, false)
      OR coalesce(upper(trim(cpt02)) BETWEEN '33533' AND '33536' AND length(trim(cpt02)) = 5, false)
      OR coalesce(upper(trim(cpt03)) BETWEEN '33510' AND '33523' AND length(trim(cpt03)) = 5, false)
      OR coalesce(upper(trim(cpt03)) BETWEEN '33533' AND '33536' AND length(trim(cpt03)) = 5, false)) AS cabg,
    (coalesce(upper(trim(cpt01)) IN ('33364', '33426', '33427'), false)
      OR coalesce(upper(trim(cpt02)) IN ('33364', '33426', '33427'), false)
      OR coalesce(upper(trim(cpt03)) IN ('33364', '33426', '33427'), false)) AS valve,
    coalesce(upper(trim(icd901)) = '410.71', false) AS nstemi
  FROM surgery_registry r LEFT JOIN hist h USING (scrssn)
),
labelled AS (
  SELECT *,
    CASE WHEN lvef = 1 AND hxchf = 1 AND curdiur = 1 THEN 'hfpef'
         WHEN lvef = 2 AND (hxchf = 1 OR curdiur = 1) THEN 'hfmef'
         WHEN lvef = 3 THEN 'hfref'
         WHEN lvef = 1 AND hxchf = 0 AND curdiur = 0 AND nyha IN (1, 2) THEN 'normal' END AS cohort
  FROM ops
),
eligible AS (
  SELECT * FROM labelled
  WHERE hxchf IS NOT NULL AND lvcgrade IS NOT NULL AND cabg AND NOT valve AND NOT nstemi
    AND surgdate > DATE '2005-01-01' AND priority IS NOT NULL AND priority <> 3
    AND NOT (coalesce(cohort, '') = 'normal' AND coalesce(mitreg IN (2, 3), false))
    AND cohort IS NOT NULL
)
SELECT e.record_id, e.scrssn, e.surgdate, e.disd, e.hxchf, e.lvef, e.nyha, e.cohort,
  v.act_last_dt,
  CAST(CAST(v.act_last_dt AS DATE) - e.surgdate AS INTEGER) AS fupdays,
  CAST(CAST(v.act_last_dt AS DATE) - e.surgdate AS INTEGER) / 365.25 + 0.1 AS fupyears,
  CASE WHEN v.living_ind = 1 THEN 0 WHEN v.living_ind IS NOT NULL THEN 1 END AS died
FROM eligible e LEFT JOIN vital_status v USING (scrssn)
