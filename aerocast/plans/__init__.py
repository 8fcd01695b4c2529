"""Jobs: compositions of the operators over the landing zone, with the table writes they need."""
