-- Every table is turned into one row for each value; whole_row tells repeated rows apart.
WITH cells(table_name, whole_row, column_name, value) AS (
    FROM (SELECT 'countries' AS name, t::VARCHAR AS whole_row, COLUMNS(*)::VARCHAR
          FROM countries t)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (name, whole_row))))
    UNION ALL
    FROM (SELECT 'cities' AS name, t::VARCHAR AS whole_row, COLUMNS(*)::VARCHAR
          FROM cities t)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (name, whole_row))))
    UNION ALL
    FROM (SELECT 'cities_alt_names' AS name, t::VARCHAR AS whole_row, COLUMNS(*)::VARCHAR
          FROM cities_alt_names t)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (name, whole_row))))
    UNION ALL
    FROM (SELECT 'nodes' AS name, t::VARCHAR AS whole_row, COLUMNS(*)::VARCHAR
          FROM nodes t)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (name, whole_row))))
    UNION ALL
    FROM (SELECT 'entity_jurisdictions' AS name, t::VARCHAR AS whole_row, COLUMNS(*)::VARCHAR
          FROM entity_jurisdictions t)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (name, whole_row))))
    UNION ALL
    FROM (SELECT 'leak_addresses' AS name, t::VARCHAR AS whole_row, COLUMNS(*)::VARCHAR
          FROM leak_addresses t)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (name, whole_row))))
    UNION ALL
    FROM (SELECT 'leak_relationships' AS name, t::VARCHAR AS whole_row, COLUMNS(*)::VARCHAR
          FROM leak_relationships t)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (name, whole_row))))
    UNION ALL
    FROM (SELECT 'ownership_addresses' AS name, t::VARCHAR AS whole_row, COLUMNS(*)::VARCHAR
          FROM ownership_addresses t)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (name, whole_row))))
    UNION ALL
    FROM (SELECT 'ownership_relationships' AS name, t::VARCHAR AS whole_row, COLUMNS(*)::VARCHAR
          FROM ownership_relationships t)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (name, whole_row))))
    UNION ALL
    FROM (SELECT 'register_addresses' AS name, t::VARCHAR AS whole_row, COLUMNS(*)::VARCHAR
          FROM register_addresses t)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (name, whole_row))))
    UNION ALL
    FROM (SELECT 'register_organisations' AS name, t::VARCHAR AS whole_row, COLUMNS(*)::VARCHAR
          FROM register_organisations t)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (name, whole_row))))
    UNION ALL
    FROM (SELECT 'register_persons' AS name, t::VARCHAR AS whole_row, COLUMNS(*)::VARCHAR
          FROM register_persons t)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (name, whole_row))))
)
SELECT table_name, column_name, count(whole_row) AS row_count,
       row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       row_count - count(DISTINCT whole_row) AS repeated_rows
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE regexp_matches(table_name, '^(countries|cities|nodes|entity_|leak_|ownership_|register_)')
GROUP BY table_name, column_name
