"""SQL (DuckDB dialect) stating what some jobs return, over the raw tables as views.

Used by the tests as an independent statement of the commit-log and store rules:
each constant is named for the table it computes and is compared with the job of
the same name.  Views: ``commit_log``, ``blobs``, ``catalog_entries``.
"""

_COMMITS = r"""
WITH recs AS (
  SELECT DISTINCT record FROM commit_log WHERE record IS NOT NULL
), lined AS (
  SELECT list_transform(string_split(record, chr(10)), lambda l: regexp_replace(l, '\r$', '')) AS ls FROM recs
), heads AS (
  SELECT regexp_extract(ls[1], '^@([0-9a-fA-F]{40})\|', 1) AS sha,
         try_strptime(regexp_extract(ls[1], '^@[0-9a-fA-F]{40}\|(.*)$', 1),
                      ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z']) AS ts,
         ls
  FROM lined
), valid AS (
  SELECT sha, ts AT TIME ZONE 'UTC' AS commit_time, ls FROM heads WHERE sha <> '' AND ts IS NOT NULL
), lines AS (
  SELECT sha, commit_time, unnest(ls[2:]) AS line FROM valid
), changes AS (
  SELECT sha, commit_time,
         regexp_extract(split_part(line, chr(9), 1), '^:\s*(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s*$',
                        ['old_mode', 'new_mode', 'old_oid', 'new_oid', 'status']) AS f,
         substr(line, strpos(line, chr(9)) + 1) AS path
  FROM lines
  WHERE starts_with(line, ':') AND strpos(line, chr(9)) > 0
), change_rows AS (
  SELECT sha, commit_time, f.old_oid AS old_oid, f.new_oid AS new_oid, f.status AS status, path
  FROM changes WHERE f.status <> ''
), kept AS (
  SELECT * FROM change_rows
  WHERE commit_time >= TIMESTAMP '2024-06-19 00:00:00' AND starts_with(path, 'models/')
    AND NOT (starts_with(status, 'D') OR regexp_full_match(new_oid, '0+'))
), saves AS (
  SELECT regexp_extract(path, '^models/([0-9a-f]{16})\.ttl$', 1) AS model_id, sha, commit_time, new_oid AS blob_oid
  FROM (SELECT *, count(*) OVER (PARTITION BY sha) AS fan_out FROM kept)
  WHERE fan_out <= 10 AND regexp_full_match(path, 'models/[0-9a-f]{16}\.ttl')
), stored AS (
  SELECT DISTINCT blob_oid FROM blobs WHERE blob_oid IS NOT NULL
)
"""

COMMIT_LOG_SCAN_SQL = _COMMITS + "SELECT sha, commit_time, old_oid, new_oid, status, path FROM change_rows"

NATIVE_SAVES_SQL = _COMMITS + "SELECT model_id, sha, commit_time, blob_oid FROM saves"

COMMIT_FAN_OUT_SQL = _COMMITS + r"""
SELECT v.sha, v.commit_time, count(k.sha) AS fan_out, count(k.sha) > 10 AS is_bulk,
       count(k.sha) FILTER (WHERE regexp_full_match(k.path, 'models/[0-9a-f]{16}\.ttl')) AS n_native
FROM valid v LEFT JOIN kept k ON v.sha = k.sha
WHERE v.commit_time >= TIMESTAMP '2024-06-19 00:00:00'
GROUP BY v.sha, v.commit_time
"""

AVAILABLE_VERSIONS_SQL = _COMMITS + """
SELECT model_id, sha, commit_time, blob_oid FROM saves WHERE blob_oid IN (SELECT blob_oid FROM stored)
"""

MISSING_BLOBS_SQL = _COMMITS + """
SELECT model_id, sha, commit_time, blob_oid, substr(blob_oid, 1, 2) || '/' || blob_oid || '.ttl' AS store_path
FROM saves WHERE blob_oid NOT IN (SELECT blob_oid FROM stored)
"""

BLOB_LOCATIONS_SQL = _COMMITS + """
SELECT model_id, sha, blob_oid, substr(blob_oid, 1, 2) || '/' || blob_oid || '.ttl' AS store_path,
       'https://raw.example.org/' || sha || '/models/' || model_id || '.ttl' AS source_url
FROM saves
"""

BLOB_SCAN_SQL = """
SELECT blob_oid, content, octet_length(content) AS n_bytes,
       blob_oid = sha1('blob '::BLOB || octet_length(content)::VARCHAR::BLOB || '\\x00'::BLOB || content) AS oid_ok
FROM (SELECT blob_oid, any_value(content) AS content FROM blobs WHERE blob_oid IS NOT NULL GROUP BY blob_oid)
"""

BY_JOB = {
    "commit_log_scan": COMMIT_LOG_SCAN_SQL,
    "native_saves": NATIVE_SAVES_SQL,
    "commit_fan_out": COMMIT_FAN_OUT_SQL,
    "available_versions": AVAILABLE_VERSIONS_SQL,
    "missing_blobs": MISSING_BLOBS_SQL,
    "blob_locations": BLOB_LOCATIONS_SQL,
    "blob_scan": BLOB_SCAN_SQL,
}
