-- Share of (cluster, package) rows at the highest version, versions ordered by
-- their digit runs as integers, then by text.
, keyed AS (
  SELECT _id,
         CASE WHEN strpos(name, '.') > 0 THEN substr(name, 1, strpos(name, '.') - 1) ELSE name END AS package,
         CASE WHEN strpos(name, '.') > 0 THEN substr(name, strpos(name, '.') + 1) END AS version
  FROM ext_active
),
ordered AS (
  SELECT *, list_transform(regexp_extract_all(version, '\d+'),
                           lambda d: {'len': length(ltrim(d, '0')), 'digits': ltrim(d, '0')}) AS runs
  FROM keyed
),
best AS (
  SELECT _id, package, version, runs FROM ordered
  QUALIFY row_number() OVER (PARTITION BY _id, package
                             ORDER BY version IS NULL, runs DESC, version DESC) = 1
),
top AS (
  SELECT package, version AS top FROM best WHERE version IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY package ORDER BY runs DESC, version DESC) = 1
)
SELECT 100.0 * count(*) FILTER (WHERE b.version IS NOT NULL AND b.version = t.top) / nullif(count(*), 0)
         AS latest_version
FROM best b LEFT JOIN top t ON t.package = b.package
