SELECT file_id,
    list_filter(declared, lambda name: NOT list_contains(header_names, name)) AS missing_columns,
    list_filter(header_names, lambda name, place: NOT list_contains(places, place)) AS extra_columns,
    places <> list_sort(places) AS reordered,
    readable,
    (SELECT count(*) FROM records WHERE records.file_id = placed.file_id) AS record_count
FROM (
    SELECT *, [list_position(header_names, name) FOR name IN declared IF list_contains(header_names, name)] AS places
    FROM files
) AS placed
