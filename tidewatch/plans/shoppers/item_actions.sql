-- Distinct actions of a known user on a known item.
SELECT DISTINCT * FROM ${valid_actions} WHERE user_id IS NOT NULL AND item_id IS NOT NULL
