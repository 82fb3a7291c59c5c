SELECT rule_id, file_name, column_name, coalesce(upper(is_currency) = 'YES', false) AS flagged
FROM file_rules
WHERE regexp_matches(
    lower(column_name),
    'price|amount|cost|fee|charge|payment|salary|wage|income|expense|revenue|[$£€₹]|usd|eur|gbp|inr'
)
