SELECT ticker FROM ex
