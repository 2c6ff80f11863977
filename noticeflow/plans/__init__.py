"""Export plans: render feeds as pipe-delimited records and write dated feed files."""
