SELECT DISTINCT event_id, lower(user_name) AS user_name, upper(action_name) AS action_name, lower(coalesce(table_name, metric_name)) AS subject, event_time
FROM platform_audit_log WHERE lower(coalesce(table_name, metric_name)) = 'finance.sales'
