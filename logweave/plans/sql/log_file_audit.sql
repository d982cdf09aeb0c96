SELECT count(*) AS total_lines, CAST(1 AS INTEGER) AS raw_columns,
       count(*) FILTER (WHERE coalesce(host, '') <> '' AND coalesce("timestamp", '') <> '' AND coalesce(method, '') <> ''
                         AND coalesce(endpoint, '') <> '' AND coalesce(protocol, '') <> '' AND coalesce(status, '') <> ''
                         AND coalesce(content_size, '') <> '') AS complete_lines,
       count(*) FILTER (WHERE raw IS NULL) AS lines_with_nulls,
       count(*) FILTER (WHERE raw IS NOT NULL) AS lines_without_nulls,
       count(*) FILTER (WHERE len(reasons) = 0) AS clean_rows,
       count(*) FILTER (WHERE len(reasons) > 0) AS rejected_rows
FROM {_checked_lines}
