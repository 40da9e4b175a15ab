SELECT * FROM clean_sessions NATURAL LEFT JOIN session_event_strings NATURAL LEFT JOIN treatment_scope
