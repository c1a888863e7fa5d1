"""Reports and fact tables built from extracted entities and relations."""
