"""Jobs: the file job, the daily database refresh and served-table maintenance."""
