"""Jobs that read named tables from a folder and run operators end to end."""
