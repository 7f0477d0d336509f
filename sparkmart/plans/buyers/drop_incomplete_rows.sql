-- Buyers with city, gender and age present.
SELECT buyer_id, city, gender, age FROM buyer_profiles WHERE city IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL
