SELECT * FROM reviews ORDER BY review_id LIMIT 5
