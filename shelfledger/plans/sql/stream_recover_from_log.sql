SELECT * FROM resume_from_state[stored_levels := restored_levels]
