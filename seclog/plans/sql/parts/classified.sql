-- `unlabelled` with the ranked threat labels of each row.
contexts AS (SELECT *, lower({{context}}) AS context FROM unlabelled),
label_list AS (
    SELECT unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM (SELECT ['benign', 'credential_attack', 'mfa_failure', 'bot_or_rate_abuse', 'waf_block',
                  'admin_risk', 'payment_fraud'] AS names)
),
scores AS (
    SELECT context, name, place,
           coalesce(sum(weight) FILTER (contains(context, lower(phrase))), 0)::BIGINT AS score
    FROM (SELECT DISTINCT context FROM contexts WHERE context IS NOT NULL),
         (label_list LEFT JOIN threat_phrases ON label = name)
    GROUP BY ALL
),
verdicts AS (
    SELECT context, max(score) AS score,
           first(name ORDER BY standing) AS top_label,
           list(name ORDER BY standing) FILTER (standing = 1 OR score > 0) AS labels
    FROM (SELECT *, row_number() OVER (PARTITION BY context ORDER BY score DESC, place) AS standing
          FROM scores)
    GROUP BY context
),
classified AS (FROM contexts LEFT JOIN verdicts USING (context))
