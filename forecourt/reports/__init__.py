"""Sales, workshop and customer reports that supplement the two data marts."""
