SELECT * FROM events_in_scopes WHERE target_group = 'TS' AND at_vendor
