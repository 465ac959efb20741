"""Table, form, head-to-head, schedule, history and rating operators over matches."""
