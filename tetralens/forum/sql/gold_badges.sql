SELECT * EXCLUDE (class_code), 'Gold' AS class
FROM badges
WHERE class_code = 1
