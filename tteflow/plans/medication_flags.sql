-- Drug classes dispensed in (surgery, discharge] per subject, plus guideline therapy.
-- Built on the cohort statement (inlined as "cohort") by the loader.
, subjects AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY scrssn ORDER BY surgdate, record_id) AS rn FROM cohort
  ) WHERE rn = 1
),
hits AS (
  SELECT s.scrssn, m.drug_class
  FROM medication_actions m
  JOIN id_crosswalk c ON m.patientsid = c.patientsid
  JOIN subjects s ON c.scrssn = s.scrssn
  WHERE CAST(m.actiondatetime AS DATE) > s.surgdate AND CAST(m.actiondatetime AS DATE) <= s.disd
),
per AS (
  SELECT scrssn,
    max(CASE WHEN drug_class = 'antiplatelet' THEN 1 ELSE 0 END) AS antiplatelet,
    max(CASE WHEN drug_class = 'antilipid' THEN 1 ELSE 0 END) AS antilipid,
    max(CASE WHEN drug_class = 'betablocker' THEN 1 ELSE 0 END) AS betablocker,
    max(CASE WHEN drug_class = 'ace' THEN 1 ELSE 0 END) AS ace,
    max(CASE WHEN drug_class = 'spiro' THEN 1 ELSE 0 END) AS spiro
  FROM hits GROUP BY scrssn
)
SELECT s.scrssn, s.cohort,
  coalesce(antiplatelet, 0) AS antiplatelet, coalesce(antilipid, 0) AS antilipid,
  coalesce(betablocker, 0) AS betablocker, coalesce(ace, 0) AS ace, coalesce(spiro, 0) AS spiro,
  CASE WHEN coalesce(ace, 0) + coalesce(spiro, 0) + coalesce(betablocker, 0) >= 2 THEN 1 ELSE 0 END AS gdmt
FROM subjects s LEFT JOIN per USING (scrssn)
