"""Jobs that run the streaming operators over recorded feeds."""
