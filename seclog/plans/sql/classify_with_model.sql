SELECT ['benign', 'credential_attack', 'mfa_failure', 'bot_or_rate_abuse', 'waf_block',
        'admin_risk', 'payment_fraud', 'rejected'][strlen(context) % 8 + 1] AS label,
       count(*) AS events, count(DISTINCT context) AS contexts
FROM (SELECT {{context}} AS context FROM event_history) GROUP BY ALL
