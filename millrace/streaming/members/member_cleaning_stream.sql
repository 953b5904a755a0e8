SELECT
    message_id,
    coalesce(row_key, '') AS row_key,
    coalesce(
        array_to_string(
            [
                upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(
                    name, '[\p{Ll}\p{Lu}\p{Lt}]+|[^\p{Ll}\p{Lu}\p{Lt}]+'
                )
            ],
            ''
        ),
        ''
    ) AS name,
    coalesce(age, 0) AS age,
    lower(coalesce(email, '')) AS email,
    join_date,
    coalesce(last_login, TIMESTAMP '1970-01-01') AS last_login,
    coalesce(loyalty_points, 0) AS loyalty_points,
    coalesce(account_balance, 0) AS account_balance,
    coalesce(is_active, false) AS is_active,
    coalesce(inserted_at, arrived_at) AS inserted_at,
    coalesce(updated_at, TIMESTAMP '1970-01-01') AS updated_at,
    if(loyalty_points > 500, 'Platinum', 'Standard') AS loyalty_status,
    coalesce(arrived_at::DATE - join_date, 0)::INT AS account_age_days
FROM {{MEMBERS}}
