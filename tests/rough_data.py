"""Queries that add key skew (one key gets a third of the rows) and edge-case values to the smallest sample tables.

All injected values, including the malformed JSON and text, are synthetic test data.
"""

DIRTY_TABLE_QUERIES = {
    "ad_clicks": """
        SELECT * REPLACE (
            if(click_id % 3 = 0, 1, user_id) AS user_id,
            if(click_id % 6 < 2, 7, creative_id) AS creative_id,
            if(click_id % 6 = 0, 5, position_id) AS position_id,
            CASE WHEN click_id % 12 = 0 THEN 26120000 WHEN click_id = 5 THEN 27250000 WHEN click_id = 7 THEN -5
                 WHEN click_id = 9 THEN 26235959 WHEN click_id = 15 THEN 27000259 ELSE click_time END AS click_time,
            if(click_id % 401 = 0, 2, label) AS label)
        FROM ad_clicks""",
    "app_installs": """
        FROM app_installs
        UNION ALL SELECT 1, app_id, app_category, [26120000, 25235959, 26000000, NULL][i % 4 + 1]
        FROM range(500) numbers (i) JOIN ad_creatives ON creative_id = 7""",
    "user_profiles": """
        SELECT * REPLACE (
            CASE user_id WHEN 2 THEN '{"a": 1, "a": "2", "A": 3, "b": {"c": 1}, "user_id": true, "d": 1e2}'
                         WHEN 3 THEN '{"late": 1} x' WHEN 4 THEN '[{"late": 1}]' WHEN 5 THEN ' {"a": "x", "a": 0.5} '
                         ELSE category_preference END AS category_preference,
            CASE user_id WHEN 2 THEN '|| lbs 1|LBS|user_id 4 4|  kw1  3   9 |' WHEN 3 THEN ''
                         WHEN 4 THEN 'a' || chr(9) || '1|a 2' || chr(160) || '3' ELSE feature_line END AS feature_line)
        FROM user_profiles""",
    "bid_log": """
        FROM bid_log
        UNION ALL SELECT 100000 + i, TIMESTAMP '2024-03-05' + INTERVAL (i) SECOND,
            '{"flag":"' || ['ClickNotice', 'bidRequestDate', 'WinNotice'][i % 3 + 1]
            || '","bid":"hot","clientIP":"10.0.0.9","priceReal":' || 900 - i || '}'
        FROM range(250) numbers (i)
        UNION ALL SELECT 200000 + generate_subscripts(lines, 1), TIMESTAMP '2024-03-09', unnest(lines)
        FROM (SELECT [
            '{"flag":"bidRequestDate","bid":"tail"} x', '[{"flag":"bidRequestDate","bid":"list"}]', 'null', '{}',
            '{''flag'':''bidRequestDate'',''bid'':''quotes''}', '{"flag":"bidRequestDate","bid":""}',
            '{"flag":"bidRequestDate","bid":"x","clientIP":"10.0.0.256","content_categories":[]}',
            '{"flag":"BidUdamMap","bid":"x","timestamp":"2024-02-30 10:00:00","bidPrice":"dear"}',
            '{"flag":"adzinfo","bid":"x","size":"3x","timestamp":"2024-03-01 24:00:00"}',
            '{"flag":"device","bid":"x","platform":"Android","timestamp":"2024-3-01 10:00:00"}',
            '{"Flag":"device","bid":"x"}'] AS lines)""",
    "loans": """
        SELECT * REPLACE (
            CASE WHEN loan_id % 3 = 0 THEN 400 WHEN loan_id = 4 THEN 'inf'::DOUBLE
                 ELSE third_party_1 END AS third_party_1,
            CASE WHEN loan_id % 3 = 0 THEN 150 WHEN loan_id = 5 THEN '-inf'::DOUBLE
                 ELSE third_party_3 END AS third_party_3,
            if(loan_id % 3 = 0, 300, third_party_4) AS third_party_4,
            if(loan_id % 10 = 0, third_party_6, 7) AS third_party_6,
            NULL AS third_party_7,
            CASE loan_id WHEN 1 THEN 'low!' WHEN 2 THEN 'low"' WHEN 7 THEN 'missing' ELSE education END AS education,
            if(loan_id = 8, 2, target) AS target)
        FROM loans""",
    "loan_logs": """
        FROM loan_logs
        UNION ALL SELECT 9, 'login', (listing_date - (i % 190)::INT)::TEXT, i % 5, NULL, '_Phone'
        FROM range(500) numbers (i) JOIN loans ON loan_id = 9
        UNION ALL SELECT 9, 'update', unnest(['2023-01/02', '2023-02-30', '2023-1-2', '2023-01-02 ']), 1, 1, '_phone'
        UNION ALL SELECT 9, 'other', '2023-01-02', 1, 1, NULL""",
    "products": """
        SELECT * REPLACE (
            CASE product_id WHEN 1 THEN 'nan'::DOUBLE WHEN 2 THEN 'inf'::DOUBLE WHEN 3 THEN 1000
                            ELSE price END AS price,
            if(product_id IN (4, 5), 'ab' || chr(8490) || 'cd THE ab ab', title) AS title,
            if(product_id = 6, '/Lone', category_path) AS category_path,
            if(product_id = 7, {'bought_together': [NULL, 7], 'also_bought': NULL, 'also_viewed': []}, related)
                AS related)
        FROM products""",
    "user_actions": """
        SELECT * REPLACE (
            if(action_id % 3 = 0, 1, user_id) AS user_id,
            CASE WHEN action_id % 12 = 0 THEN TIMESTAMP '2024-04-29 23:00:00'
                 WHEN action_id = 5 THEN TIMESTAMP '2024-04-30' ELSE action_time END AS action_time,
            CASE WHEN action_id % 9 = 0 THEN 'nan'::DOUBLE WHEN action_id BETWEEN 300 AND 600 THEN NULL
                 ELSE duration END AS duration,
            if(action_id % 11 = 0, 'inf'::DOUBLE, amount) AS amount)
        FROM user_actions""",
    "reviews": """
        SELECT * REPLACE (
            if(review_id % 3 = 0, 1, user_id) AS user_id,
            if(review_id % 6 < 2, 3, product_id) AS product_id,
            if(review_id = 6, 'nan'::DOUBLE, rating) AS rating,
            CASE review_id WHEN 1 THEN [1] WHEN 2 THEN [1, NULL] ELSE helpful END AS helpful,
            CASE review_id WHEN 1 THEN '' WHEN 2 THEN ' a: b ' ELSE summary END AS summary,
            CASE review_id
                WHEN 1 THEN 'Aa Bb Cc, éAa Bb; ' || chr(131072) || 'Aa Bb; Aa Bb7 Dd' || chr(10) || chr(10)
                            || 'Ee Ff  Gg <br>x/:ab%2F5 yy ' || chr(131072) || ' rating: 9'
                WHEN 2 THEN repeat('long words here ', 3000) || 'Last Name' ELSE review_text END AS review_text)
        FROM reviews""",
    "model_scores": """
        SELECT * REPLACE (
            if(instance_id % 3 = 0, 1, user_id) AS user_id, if(instance_id % 3 = 1, 7, creative_id) AS creative_id,
            CASE WHEN instance_id % 3 = 2 AND model_name = 'trees_a' THEN 0.5 WHEN instance_id = 4 THEN 'nan'::DOUBLE
                 ELSE prob END AS prob)
        FROM model_scores""",
    "embeddings": """
        SELECT * REPLACE (
            CASE WHEN vec_id % 3 = 0 THEN (SELECT embedding FROM embeddings WHERE vec_id = 1)
                 WHEN vec_id = 2 THEN embedding[2:] WHEN vec_id = 4 THEN [0 * x FOR x IN embedding]
                 WHEN vec_id = 5 THEN embedding[2:] || ['nan'::FLOAT]
                 WHEN vec_id = 7 THEN embedding[2:] || [NULL::FLOAT]
                 WHEN vec_id = 8 THEN NULL ELSE embedding END AS embedding)
        FROM embeddings""",
}
