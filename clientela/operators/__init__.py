"""DataFrame-to-DataFrame operators of the customer-portfolio library."""
