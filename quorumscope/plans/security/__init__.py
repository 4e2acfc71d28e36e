"""Cost and potential return of an attack on the network's consensus."""
