"""Streaming jobs: land the topic (bronze), validate (silver and quarantine), and
keep the gold tables current. Each returns the started query handles; the same
operators as the batch jobs run inside them."""
