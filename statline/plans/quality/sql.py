"""DuckDB reference query for the input audit."""

from statline.sources.schemas import KEY_COLUMNS, REQUIRED_COLUMNS


def _build_violations_sql(table: str) -> str:
    source = "(SELECT DISTINCT * FROM posts)" if table == "posts" else table
    duplicate_keys = f"SELECT 1 FROM {source} GROUP BY {', '.join(KEY_COLUMNS[table])} HAVING count(*) > 1"
    conflict_count = (
        f"(SELECT count(*) FROM ({duplicate_keys}))" if KEY_COLUMNS[table] else "0"
    )
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS[table])
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_cnt,
           count(*) FILTER ({is_incomplete}) AS incomplete_cnt, {conflict_count} AS conflict_cnt
    FROM {table}
    """


INPUT_AUDIT = "UNION ALL".join(map(_build_violations_sql, REQUIRED_COLUMNS))
