"""Silver and gold models shared by all reports."""
