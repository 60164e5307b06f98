-- Composite endpoint per subject: first heart-failure admission inside follow-up, or death.
-- Built on the cohort statement (inlined as "cohort") by the loader.
, subjects AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY scrssn ORDER BY surgdate, record_id) AS rn FROM cohort
  ) WHERE rn = 1
),
keys AS (
  SELECT c.patientsid, s.scrssn, s.surgdate, s.act_last_dt
  FROM id_crosswalk c JOIN subjects s ON c.scrssn = s.scrssn
),
linked AS (
  SELECT DISTINCT k.scrssn, a.inpatientsid, a.principaldiagnosisicd9sid AS dx9, a.principaldiagnosisicd10sid AS dx10,
    CAST(CAST(a.admitdatetime AS DATE) - k.surgdate AS INTEGER) AS days
  FROM admissions a JOIN keys k ON a.patientsid = k.patientsid
  WHERE CAST(a.admitdatetime AS DATE) > k.surgdate AND CAST(a.admitdatetime AS DATE) < CAST(k.act_last_dt AS DATE)
),
hf AS (
  SELECT scrssn, min(days) AS readmit_time FROM linked
  WHERE dx9 IN (SELECT dxsid FROM dx_code_sets WHERE code_system = 'ICD9' AND code_set = 'hf')
     OR dx10 IN (SELECT dxsid FROM dx_code_sets WHERE code_system = 'ICD10' AND code_set = 'hf')
  GROUP BY scrssn
)
SELECT s.scrssn, s.cohort, hf.readmit_time,
  CASE WHEN hf.readmit_time IS NOT NULL THEN 1 ELSE 0 END AS hf_readmit,
  CASE WHEN hf.readmit_time IS NOT NULL OR s.died = 1 THEN 1 ELSE 0 END AS event,
  coalesce(hf.readmit_time, s.fupdays) AS comp_time,
  (coalesce(hf.readmit_time, s.fupdays) + 1) / 365.24 AS comp_years,
  CASE WHEN (coalesce(hf.readmit_time, s.fupdays) + 1) / 365.24 > 10 THEN 0
       ELSE CASE WHEN hf.readmit_time IS NOT NULL OR s.died = 1 THEN 1 ELSE 0 END END AS event10
FROM subjects s LEFT JOIN hf USING (scrssn)
