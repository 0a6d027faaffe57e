"""DuckDB reference queries for the jobs in `rest`."""

_RESPONSES = """(
    SELECT *, CASE
            WHEN status = 'ok' AND json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
            WHEN status = 'ok' THEN [document]
        END AS elements,
        len(elements) AS records
    FROM (
        SELECT *, try_cast(body AS JSON) AS document, CASE
            WHEN status_code IS NULL THEN 'no_answer'
            WHEN elapsed_ms > 100000 THEN 'timeout'
            WHEN status_code NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN json_type(document) IN ('ARRAY', 'OBJECT') THEN 'ok'
            ELSE 'bad_body'
        END AS status
        FROM api_responses
    )
)"""

_IS_COMPLETE = (
    "base_url <> '' AND relative_url <> '' AND path <> '' AND file_name <> ''"
)

_REQUESTS = f"""(
    SELECT entry_no, source_name, destination.path AS path, destination.file_name AS file_name,
        CASE WHEN {_IS_COMPLETE} THEN base_url || relative_url END AS url,
        unnest([DATE '2024-04-30', DATE '2024-05-01', DATE '2024-05-02']) AS run_date
    FROM api_endpoints
)"""


def attempts_sql(max_attempts: int) -> str:
    """Build a subquery with `max_attempts` responses per entry and date, even after a success."""
    return f"""(
        SELECT * REPLACE (if(url IS NULL, 'invalid', coalesce(status, 'no_answer')) AS status)
        FROM (SELECT *, unnest(generate_series(1, {max_attempts}))::INTEGER AS attempt FROM {_REQUESTS})
        LEFT JOIN {_RESPONSES} USING (url, run_date, attempt)
    )"""


DATED_RESPONSES = f"""(
    FROM {attempts_sql(1)}
    WHERE status = 'ok'
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY run_date, path, file_name)
)"""

DATED_RESPONSES_AFTER_RESTART = f"""(
    FROM {attempts_sql(2)}
    WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY run_date, path, file_name ORDER BY entry_no DESC, attempt
    ) = 1
)"""

CURRENT_RESPONSES = f"""(
    FROM {DATED_RESPONSES} QUALIFY run_date = max(run_date) OVER (PARTITION BY path, file_name)
)"""

CURRENT_LANDINGS = (
    f"SELECT path, file_name, run_date, entry_no, records FROM {CURRENT_RESPONSES}"
)

DATED_LANDINGS = f"""
    SELECT run_date, path, file_name,
        path || strftime(run_date, '/%Y/%m/%d/') || file_name AS landing_path, entry_no, records
    FROM {DATED_RESPONSES}
"""

OUTCOMES_WITH_RETRIES = f"""
    SELECT entry_no, run_date, attempt AS attempts, status, records
    FROM {attempts_sql(3)}
    WHERE url IS NOT NULL AND (status = 'ok' OR attempt = 3)
    QUALIFY attempt = min(attempt) OVER (PARTITION BY entry_no, run_date)
"""

OUTCOMES_AFTER_RESTART = f"""
    SELECT entry_no, if(succeeded_in = 1, 1, 2) AS requests, succeeded_in,
        entry_no IS NOT DISTINCT FROM
            max(entry_no) FILTER (succeeded_in IS NOT NULL) OVER (PARTITION BY path, file_name)
            AS holds_destination
    FROM (
        SELECT entry_no, path, file_name, min(attempt) FILTER (status = 'ok') AS succeeded_in
        FROM {attempts_sql(2)}
        WHERE url IS NOT NULL AND run_date = '2024-05-02'
        GROUP BY 1, 2, 3
    )
"""

SOURCE_HEALTH = f"""
    SELECT source_name, run_date, count(*) AS entries,
        count(*) FILTER (url IS NULL) AS invalid,
        count(*) FILTER (status = 'ok') AS succeeded,
        entries - invalid - succeeded AS failed,
        coalesce(sum(records), 0)::BIGINT AS records,
        avg(elapsed_ms) FILTER (status = 'ok') AS avg_elapsed_ms,
        max(elapsed_ms) FILTER (status = 'ok') AS max_elapsed_ms
    FROM {attempts_sql(1)}
    GROUP BY 1, 2
"""

STALE_DESTINATIONS = f"""
    SELECT path, file_name,
        max(run_date) FILTER (status = 'ok') OVER destination AS landed_on,
        run_date AS last_run,
        status AS last_status
    FROM {attempts_sql(1)}
    WHERE url IS NOT NULL
    WINDOW destination AS (PARTITION BY path, file_name)
    QUALIFY row_number() OVER (destination ORDER BY run_date DESC, entry_no DESC) = 1
        AND landed_on IS DISTINCT FROM run_date
"""

PAGED_LISTINGS = f"""
    WITH RECURSIVE good_pages AS (
        SELECT url, records, next_url FROM {_RESPONSES}
        WHERE run_date = '2024-05-01' AND attempt = 1 AND status = 'ok'
    ), walk AS (
        SELECT entry_no, url, [url] AS visited FROM {_REQUESTS}
        WHERE url IS NOT NULL AND run_date = '2024-05-01'
        UNION ALL
        SELECT entry_no, next_url, list_append(visited, next_url)
        FROM walk JOIN good_pages USING (url)
        WHERE NOT list_contains(visited, next_url)
    )
    SELECT entry_no,
        count(records) OVER listing::INTEGER AS pages,
        coalesce(sum(records) OVER listing, 0)::BIGINT AS records,
        CASE
            WHEN good_pages.url IS NULL THEN 'failed' WHEN next_url IS NULL THEN 'end' ELSE 'loop'
        END AS stop_reason,
        walk.url AS last_url
    FROM walk LEFT JOIN good_pages ON walk.url = good_pages.url
    WINDOW listing AS (PARTITION BY entry_no)
    QUALIFY len(visited) = max(len(visited)) OVER listing
"""

LANDED_LISTINGS = f"""
    SELECT destination.path AS path, destination.file_name AS file_name, entry_no, records
    FROM ({PAGED_LISTINGS}) JOIN api_endpoints USING (entry_no)
    WHERE stop_reason <> 'failed'
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY path, file_name)
"""

_IS_READABLE = "coalesce(json_type(try_cast(content AS JSON)) = 'ARRAY', false)"

MANIFEST_ENTRIES = f"""
    SELECT file_path, entry_pos::INTEGER AS entry_pos,
        entry ->> '$.source_name' AS source_name,
        entry ->> '$.base_url' AS base_url,
        entry ->> '$.relative_url' AS relative_url,
        entry ->> '$.destination.container' AS container,
        entry ->> '$.destination.path' AS path,
        entry ->> '$.destination.file_name' AS file_name
    FROM (
        SELECT file_path, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_pos
        FROM (
            SELECT file_path, json_extract(try_cast(content AS JSON), '$[*]') AS entries
            FROM manifest_files
            WHERE {_IS_READABLE}
        )
    )
"""

MANIFEST_PROBLEMS = f"""
    WITH entries AS ({MANIFEST_ENTRIES})
    SELECT file_path, 0 AS entry_pos, 'unreadable_file' AS problem
    FROM manifest_files WHERE NOT {_IS_READABLE}
    UNION ALL
    SELECT file_path, entry_pos, 'incomplete'
    FROM entries WHERE ({_IS_COMPLETE}) IS NOT TRUE
    UNION ALL
    SELECT file_path, entry_pos, 'bad_scheme'
    FROM entries
    WHERE base_url <> '' AND base_url NOT ILIKE 'http://%' AND base_url NOT ILIKE 'https://%'
    UNION ALL
    SELECT file_path, entry_pos, 'unsafe_path'
    FROM entries
    WHERE path LIKE '/%' OR file_name LIKE '/%'
        OR contains(concat('/', path, '/', file_name, '/'), '/../')
    UNION ALL
    SELECT file_path, entry_pos, 'shared_destination'
    FROM entries
    WHERE path <> '' AND file_name <> ''
    QUALIFY count(*) OVER (PARTITION BY path, file_name) > 1
"""
