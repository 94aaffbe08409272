"""Export source specifications.

Each export arrives as CSV with a fixed, positional header row. The headers
below are the operator's original export headers, in file order, followed by
the English column names this package stores them under.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LOAD_COLUMNS = ("dt", "source_file", "file_hash", "ingested_at")


@dataclass(frozen=True)
class SourceSpec:
    name: str
    table: str
    headers: tuple[str, ...]
    columns: tuple[str, ...]
    path_hints: tuple[str, ...]

    @property
    def width(self) -> int:
        return len(self.columns)

    def string_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])


# Original export headers of the five sources, in file order.
USER_HEADERS = (
    "ID", "用户信息", "手机号", "银行卡号", "上级ID", "VIP等级", "分销等级", "渠道", "注册时间",
    "注册IP", "最后登录时间", "首充时间", "累计流水", "累计充值", "累计提现", "Cash余额",
    "JCoin余额", "账户状态",
)
RECHARGE_HEADERS = (
    "用户ID", "渠道来源", "用户昵称", "用户累充", "用户累提", "手机号", "创建时间", "订单号",
    "三方订单号", "用户获得金额", "实际支付金额", "赠送金额", "支付方式", "订单状态", "支付时间",
    "支付通道", "是否首充", "注册时间",
)
WITHDRAW_HEADERS = (
    "提现ID", "用户ID", "渠道来源", "提现订单号", "平台订单号", "提现金额", "首次提现", "手续费",
    "到账金额", "订单状态", "拒绝原因", "提现信息", "付款通道", "申请时间", "提交时间", "完成时间",
)
BET_HEADERS = (
    "日期", "ID", "渠道来源", "用户ID", "用户手机号", "游戏类型", "平台名称", "子游戏名称", "币种",
    "投注金额", "派彩金额", "会员盈亏",
)
BONUS_HEADERS = (
    "用户UID", "彩金金额", "领取时间", "彩金类型", "注册时间", "注册IP", "首充时间", "渠道号ID",
)

USER = SourceSpec(
    "user", "user_exports", USER_HEADERS,
    ("user_id", "user_name", "phone", "bank_card", "parent_user_id", "vip_level",
     "distribution_level", "channel_raw", "register_time", "register_ip", "last_login_time",
     "first_recharge_time", "turnover_amt_raw", "lifetime_recharge_amt_raw",
     "lifetime_withdraw_amt_raw", "cash_balance_raw", "jcoin_balance_raw", "account_status_raw"),
    ("用户数据", "用户", "user"),
)
RECHARGE = SourceSpec(
    "recharge", "deposit_exports", RECHARGE_HEADERS,
    ("user_id", "channel_source", "user_nickname", "user_lifetime_recharge",
     "user_lifetime_withdraw", "phone", "created_time", "order_id", "third_order_id",
     "gain_amt_raw", "pay_amt_raw", "gift_amt_raw", "pay_method", "status_raw", "pay_time",
     "pay_channel", "is_first_recharge_raw", "register_time"),
    ("充值订单", "充值", "recharge"),
)
WITHDRAW = SourceSpec(
    "withdraw", "withdraw_exports", WITHDRAW_HEADERS,
    ("withdraw_id", "user_id", "channel_source", "withdraw_order_id", "platform_order_id",
     "withdraw_amt_raw", "first_withdraw_raw", "fee_amt_raw", "arrival_amt_raw", "status_raw",
     "reject_reason", "withdraw_info", "pay_channel", "apply_time", "submit_time", "finish_time"),
    ("提现订单", "提现", "withdraw"),
)
BET = SourceSpec(
    "bet", "bet_exports", BET_HEADERS,
    ("bet_date", "bet_id", "channel_source", "user_id", "user_phone", "game_type",
     "platform_name", "sub_game_name", "currency", "bet_amt_raw", "payout_amt_raw",
     "profit_amt_raw"),
    ("投注数据", "投注", "bet"),
)
BONUS = SourceSpec(
    "bonus", "bonus_exports", BONUS_HEADERS,
    ("user_id", "bonus_amt_raw", "claim_time", "bonus_type", "register_time", "register_ip",
     "first_recharge_time", "channel_id"),
    ("彩金数据", "彩金", "bonus"),
)

SOURCES: tuple[SourceSpec, ...] = (USER, RECHARGE, WITHDRAW, BET, BONUS)
BY_NAME = {s.name: s for s in SOURCES}

# Status texts as exported.
RECHARGE_SUCCESS = "充值成功"
RECHARGE_PENDING = "支付中"
RECHARGE_FAILED = "充值失败"
WITHDRAW_PAID = "三方付款成功"
WITHDRAW_FAILED = "三方付款失败"
WITHDRAW_REJECTED = "审核拒绝"
RAW_TABLES = tuple(s.table for s in SOURCES)
