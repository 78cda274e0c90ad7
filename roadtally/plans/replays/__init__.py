"""Jobs that replay the recorded topic in stages."""
