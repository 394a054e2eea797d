-- The valid page views and purchases that have a user.
SELECT * FROM accepted_records WHERE event_type <> 'system_error' AND user_id IS NOT NULL
