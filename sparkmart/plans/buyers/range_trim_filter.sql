-- Buyers with 0 <= spend <= 5000.
SELECT buyer_id, spend_90d FROM buyer_profiles WHERE spend_90d BETWEEN 0 AND 5000
