"""Jobs over video site data: schedule feeds, video pages and replay viewership by game and team."""
