-- An expression: the reason that the audit trail gives for a change.
CASE WHEN previous_user_id IS NULL THEN 'Initial ownership assignment'
     WHEN has_priority_credit THEN 'Priority credit (immediate or payment increase)'
     WHEN rule_score > previous_rule_score THEN 'Higher priority payment method'
     ELSE 'Ownership reassigned' END
