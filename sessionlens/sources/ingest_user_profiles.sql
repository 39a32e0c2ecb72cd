-- Profile rows with identical resent rows collapsed.
SELECT DISTINCT user_id, username, name, age, professional, city, sex FROM user_profiles
