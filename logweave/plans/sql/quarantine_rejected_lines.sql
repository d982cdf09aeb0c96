SELECT line_id, raw, reasons
FROM {_checked_lines}
WHERE len(reasons) > 0
