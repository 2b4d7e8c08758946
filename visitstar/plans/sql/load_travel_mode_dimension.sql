SELECT mode_id, mode_type FROM modes
