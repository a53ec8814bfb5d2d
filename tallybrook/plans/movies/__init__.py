"""Movie listings: live reports and a rating model."""
