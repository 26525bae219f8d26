"""Jobs that read a warehouse folder and run end to end."""
