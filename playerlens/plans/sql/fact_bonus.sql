-- Counted claims, without deduplication.
SELECT * FROM stage_bonus
