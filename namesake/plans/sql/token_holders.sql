SELECT token, count(*) AS holders FROM profile_tokens GROUP BY token
