-- Every profile row, declared columns in order.
SELECT user_id, username, name, age, professional, city, sex FROM user_profiles
