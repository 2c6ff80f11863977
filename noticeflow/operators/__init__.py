"""DataFrame operators that build the notice feeds and the reports on top of them."""
