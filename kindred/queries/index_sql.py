"""DuckDB reference SQL for the `index` queries."""

INDEX_COMPACT = "SELECT DISTINCT band_id, bucket_hash, pid FROM lsh_buckets"

INDEX_DATABASE_LOAD = """
SELECT band_id, count(*) AS entries, count(DISTINCT bucket_hash) AS buckets, count(DISTINCT pid) AS playlists,
       min(pid) AS min_pid, max(pid) AS max_pid
FROM lsh_buckets GROUP BY band_id
"""

INDEX_SUMMARY = """
SELECT count(*) AS entries, count(DISTINCT (band_id, bucket_hash, pid)) AS distinct_entries,
       count(DISTINCT pid) AS playlists, count(DISTINCT (band_id, bucket_hash)) AS buckets
FROM lsh_buckets
"""

INDEX_PREVIEW = """
SELECT (row_number() OVER (ORDER BY band_id, bucket_hash, pid))::INT AS position, band_id, bucket_hash, pid
FROM lsh_buckets QUALIFY position <= 5
"""

INDEX_ENTRIES_PER_PLAYLIST = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, pid))::INT AS rank, pid, count(*) AS bucket_count
FROM lsh_buckets GROUP BY pid QUALIFY rank <= 20
"""

INDEX_UNIQUE_BUCKETS = """
SELECT (row_number() OVER (ORDER BY count(DISTINCT bucket_hash) DESC, pid))::INT AS rank, pid,
       count(DISTINCT bucket_hash) AS unique_buckets, count(*) AS total_entries
FROM lsh_buckets GROUP BY pid QUALIFY rank <= 20
"""

INDEX_HOT_BUCKETS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, band_id, bucket_hash))::INT AS rank, band_id, bucket_hash,
       count(*) AS playlist_count
FROM lsh_buckets GROUP BY band_id, bucket_hash HAVING count(*) > 1 QUALIFY rank <= 20
"""

INDEX_SHARED_BUCKETS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, a.pid, b.pid))::INT AS rank, a.pid AS pid_a, b.pid AS pid_b,
       count(*) AS shared_buckets
FROM lsh_buckets a JOIN lsh_buckets b USING (band_id, bucket_hash)
WHERE a.pid < b.pid GROUP BY a.pid, b.pid QUALIFY rank <= 50
"""

INDEX_ENTRY_HISTOGRAM = """
SELECT bucket_count, count(*) AS playlist_count
FROM (SELECT count(*) AS bucket_count FROM lsh_buckets GROUP BY pid) GROUP BY bucket_count
"""

INDEX_ISOLATED_PLAYLISTS = """
SELECT pid FROM lsh_buckets
EXCEPT
SELECT a.pid FROM lsh_buckets a JOIN lsh_buckets b USING (band_id, bucket_hash) WHERE a.pid != b.pid
"""

INDEX_BAND_LOAD = """
SELECT band_id, count(*) AS buckets, count(*) FILTER (size > 1) AS shared_buckets, max(size) AS largest_bucket,
       sum(size * (size - 1) // 2)::BIGINT AS comparisons
FROM (SELECT band_id, count(DISTINCT pid) AS size FROM lsh_buckets GROUP BY band_id, bucket_hash) GROUP BY band_id
"""
