WITH in_force AS (
    SELECT source_name, file_name, column_name, field_name, arg_max(new_value, (edited_at, edit_id)) AS new_value
    FROM rule_edits
    WHERE new_value IS NOT NULL AND field_name IS NOT NULL
    GROUP BY ALL
),
edits AS (
    SELECT source_name, file_name, column_name, map_from_entries(list((field_name, new_value))) AS changes
    FROM in_force
    GROUP BY ALL
)
SELECT
    rule_id, source_name, file_name, column_name,
    coalesce(changes['data_type'], data_type) AS data_type,
    coalesce(changes['is_numeric'], is_numeric, 'No') AS is_numeric,
    coalesce(changes['is_mandatory'], is_mandatory, 'No') AS is_mandatory,
    coalesce(changes['is_unique'], is_unique, 'No') AS is_unique,
    coalesce(changes['is_primary_key'], is_primary_key, 'No') AS is_primary_key,
    coalesce(changes['is_foreign_key'], is_foreign_key, 'No') AS is_foreign_key,
    coalesce(changes['lookup_column'], lookup_column) AS lookup_column,
    coalesce(changes['is_auto_gen'], is_auto_gen, 'No') AS is_auto_gen,
    coalesce(changes['is_default'], is_default, 'No') AS is_default,
    coalesce(changes['is_sensitive'], is_sensitive, 'No') AS is_sensitive,
    coalesce(changes['is_encrypted'], is_encrypted, 'No') AS is_encrypted,
    coalesce(changes['is_currency'], is_currency, 'No') AS is_currency,
    coalesce(changes['is_measurement'], is_measurement, 'No') AS is_measurement
FROM file_rules LEFT JOIN edits USING (source_name, file_name, column_name)
