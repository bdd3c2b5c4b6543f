"""Jobs that write data: loaders, the daily refresh, table maintenance and report publishing."""
