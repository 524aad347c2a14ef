SELECT record_no, id, $_cleaned FROM brewery_feed
