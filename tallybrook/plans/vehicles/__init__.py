"""Vehicle fuel consumption and emissions: live reports, regression and clustering."""
