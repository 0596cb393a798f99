"""Input readers for stored tables, timetable feeds, station files and board payloads."""
