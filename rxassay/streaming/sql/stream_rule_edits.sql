SELECT source_name, file_name, column_name, field_name, new_value, edit_id, edited_at
FROM rule_edits
WHERE source_name IS NOT NULL AND file_name IS NOT NULL AND column_name IS NOT NULL AND new_value IS NOT NULL
    AND field_name IN (
        'data_type', 'is_numeric', 'is_mandatory', 'is_unique', 'is_primary_key', 'is_foreign_key', 'lookup_column',
        'is_auto_gen', 'is_default', 'is_sensitive', 'is_encrypted', 'is_currency', 'is_measurement'
    )
QUALIFY row_number() OVER (
    PARTITION BY source_name, file_name, column_name, field_name ORDER BY edited_at DESC, edit_id DESC
) = 1
